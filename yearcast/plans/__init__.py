"""End-to-end jobs and ready-to-run reports composed from the operators."""
