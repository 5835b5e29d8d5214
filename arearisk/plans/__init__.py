"""End-to-end batch jobs for training, reporting and table maintenance."""
