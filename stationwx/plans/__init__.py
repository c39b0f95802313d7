"""End-to-end batch jobs, from input folders to written outputs."""
