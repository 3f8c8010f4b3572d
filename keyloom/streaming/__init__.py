"""Streaming jobs that process newly landed files. Each job can be safely stopped and restarted at any point."""
