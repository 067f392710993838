"""DataFrame -> DataFrame operators: scoping, linking, dedupe, diffs, reshaping, batching."""
