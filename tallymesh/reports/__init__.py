"""End-to-end jobs that read raw text and write a report."""
