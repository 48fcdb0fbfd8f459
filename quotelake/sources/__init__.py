"""Lake and catalog storage: landing, replacing, merging and publishing."""
