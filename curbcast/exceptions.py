"""Exceptions raised for invalid or missing job input."""


class InputError(ValueError):
    """Base class for errors that the caller can fix by correcting the input."""


class MissingColumnError(InputError):
    """A table is missing a required column."""


class MissingMonthError(InputError):
    """A requested month has no rows."""


class MissingModelError(InputError):
    """A requested model was not found in storage."""


class SettingError(InputError):
    """A setting is outside its allowed range."""
