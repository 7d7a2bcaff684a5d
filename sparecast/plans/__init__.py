"""Pipelines that apply the operators to the input tables."""

from sparecast.plans.planning import Planning

__all__ = ["Planning"]
