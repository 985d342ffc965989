"""CLI commands, one function each. A command returns a DataFrame to display, or None if it has no output."""
