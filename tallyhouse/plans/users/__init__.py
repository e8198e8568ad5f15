"""User activity jobs: date lists, activity bitmaps, per-browser activity maps, and engagement reports."""
