"""Data sources and sinks: topics, landing directories, the data lake and alert stores."""
