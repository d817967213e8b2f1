"""Cutting lineage in the folder that the whole cluster shares."""

from __future__ import annotations

from courtside.workspace import settled

__all__ = ["settled"]
