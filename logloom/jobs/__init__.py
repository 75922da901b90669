"""End-to-end batch jobs that read their input from storage and write their output back."""
