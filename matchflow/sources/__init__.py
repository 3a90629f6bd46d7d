"""Event sources and sinks: downloaded files, topics, the event history and exports."""
