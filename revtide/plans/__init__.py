"""The end-to-end revenue model and the batch jobs that persist, export and refresh it."""
