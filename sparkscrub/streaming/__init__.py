"""The same treatments on Structured Streaming: files arriving in a folder are
cleaned, profiled or prepared with frozen recipes, and results are appended to an
output table. Every run is checkpointed, so a stopped job resumes where it left off
without losing or repeating rows."""

from sparkscrub.streaming.streams import (
    apply_recipe_stream, clean_stops_stream, committed_batches, file_stream, latest_versions_stream, profile_missing_stream,
    read_batches, read_latest, run_available, spell_fix_stream,
)

__all__ = ["apply_recipe_stream", "clean_stops_stream", "committed_batches", "file_stream", "latest_versions_stream", "profile_missing_stream",
           "read_batches", "read_latest", "run_available", "spell_fix_stream"]
