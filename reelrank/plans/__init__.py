"""End-to-end jobs that read stored inputs, compose operators and write outputs."""
