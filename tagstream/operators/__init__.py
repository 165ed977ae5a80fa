"""DataFrame -> DataFrame operators. Each is a lazy plan; nothing here collects."""
