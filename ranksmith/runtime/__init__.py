"""Session configuration, size limits, file system access and the shared scratch directory."""
