"""Read-only analyses of a log, its labels and the rule catalog."""
