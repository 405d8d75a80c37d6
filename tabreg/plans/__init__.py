"""Multi-step jobs: exploration, experiments, batch scoring and the end-to-end workflow."""
