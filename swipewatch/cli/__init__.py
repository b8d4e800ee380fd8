"""The `swipewatch` command-line interface."""
