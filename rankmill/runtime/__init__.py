"""Sessions, the shared folder that holds intermediate results, and support for iterative jobs."""
