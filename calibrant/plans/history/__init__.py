"""Record history derived from the snapshot logs: versions, edits and deletions."""
