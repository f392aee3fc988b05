"""DataFrame-to-DataFrame operators: frames, moments, tests, models, collection and cleaning."""
