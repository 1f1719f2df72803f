"""DataFrame transforms for each layer, shared by batch and streaming jobs."""
