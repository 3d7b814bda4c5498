"""DataFrame -> DataFrame transforms. None of them writes or collects."""
