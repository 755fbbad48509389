"""Gallerypulse turns exhibition kiosk button presses into clean fact tables and reports."""

from gallerypulse.session import build_session
from gallerypulse.settings import Batching, Rules

__all__ = ["Batching", "Rules", "build_session"]
