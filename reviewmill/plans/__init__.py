"""End-to-end jobs that read one layer of the data lake and write the next."""
