"""Read source extracts and publish tables atomically, so that a failed job never exposes a partial write."""
