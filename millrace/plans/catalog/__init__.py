"""Book catalog jobs: book and author views, searches, and bulk edits."""
