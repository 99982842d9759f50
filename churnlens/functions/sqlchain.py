"""Compose reference SQL from named stages into one WITH query."""

from __future__ import annotations


def with_stages(stages: list[tuple[str, str]], final: str) -> str:
    """``WITH name AS (body), ... final`` for the given ordered stages."""
    ctes = ",\n".join(f"{name} AS ({body.strip()})" for name, body in stages)
    return f"WITH {ctes}\n{final.strip()}"
