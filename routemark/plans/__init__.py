"""End-to-end jobs that validate the input, transform it, publish the result and report metrics."""
