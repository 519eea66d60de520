"""End-to-end plans: one function per query, and runnable jobs that write results."""
