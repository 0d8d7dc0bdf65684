"""DataFrame operators shared by all platforms. None requires a large group to fit in a single task."""
