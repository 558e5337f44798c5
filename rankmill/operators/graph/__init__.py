"""Link graph construction and structural metrics."""
