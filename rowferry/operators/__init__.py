"""Schema-agnostic DataFrame operators for numbering, batching, joining and loading."""
