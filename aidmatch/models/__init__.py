"""Pluggable encoders and language models, plus small models fitted on the service's data."""
