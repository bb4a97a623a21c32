"""Jobs that learn labels and new rules from logged API calls."""
