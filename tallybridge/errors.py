"""Errors that abort a job before it writes any output."""


class ConfigurationError(ValueError):
    """An option, mapping table or program definition is invalid."""


class ConflictingCodesError(ConfigurationError):
    """A source has multiple element mappings for the same code, ignoring case and padding."""
