"""Individual stages of the collection and cleaning pipelines."""
