"""DataFrame -> DataFrame building blocks shared by batch and streaming jobs."""
