"""Sources and sinks: the topic, dropped reading files, the search store and consumer commits."""
