"""Table reads, paged API captures, landed tables and file exports."""
