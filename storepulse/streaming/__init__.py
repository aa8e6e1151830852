"""Streaming jobs: inputs read with ``readStream``, tables maintained per
micro-batch with exactly-once commits."""
