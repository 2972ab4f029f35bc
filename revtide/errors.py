"""Exceptions raised by revtide jobs."""


class RevtideError(Exception):
    """Base class for job failures."""


class InputError(RevtideError):
    """An input is missing, lacks a column or cannot be read."""


class ExportError(RevtideError):
    """An export or a table could not be written."""


class ImbalanceError(RevtideError):
    """The waterfall does not reconcile and the caller requested strict checking."""
