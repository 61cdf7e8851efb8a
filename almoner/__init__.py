"""Almoner: donor targeting for charity appeals on Apache Spark."""

from almoner.config import Appeal, Training
from almoner.errors import InputError
from almoner.runtime.session import build_session

__all__ = ["Appeal", "InputError", "Training", "build_session"]
