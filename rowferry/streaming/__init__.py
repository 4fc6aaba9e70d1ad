"""Long-running, stateful streaming stages that resume after a restart."""
