"""Exceptions and warnings raised by this library."""


class SmelteryError(Exception):
    """Base class for non-retryable errors: the request cannot succeed as given."""


class SpecError(SmelteryError):
    """A spec is malformed or does not match its source schema."""


class SourceError(SmelteryError):
    """A source is misconfigured, missing, or no longer contains the requested data."""


class SchemaError(SmelteryError):
    """Data cannot be conformed to a declared schema."""


class WriteRejectedError(SmelteryError):
    """A write was rejected, leaving its target unchanged."""


class ModelError(SmelteryError):
    """A model cannot be found, or cannot be trained on or applied to the given input."""


class LoadWarning(UserWarning):
    """A load proceeded, but its result may not be what the spec's author intended."""
