"""Read input tables and write outputs atomically, so an interruption leaves no partial table."""
