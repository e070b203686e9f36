"""Models trained and scored on the cluster instead of in an external modeling service."""
