"""Job settings passed as arguments instead of being read from property files."""

from __future__ import annotations

from dataclasses import dataclass


@dataclass(frozen=True)
class DecodeSettings:
    """Settings of the beacon decoder.

    ``cipher_key`` and ``cipher_iv`` are the 16-byte AES-128-CBC key and IV of
    encrypted ``data`` payloads.  They are deployment secrets and have no
    default here; pass them from your secret store.
    """

    cipher_key: str
    cipher_iv: str
    allowed_institutions: tuple[int, ...] = (1, 2, 4)
    always_live_institutions: tuple[int, ...] = (1,)
    uid_max_chars: int = 100


@dataclass(frozen=True)
class MetricSettings:
    """Settings shared by the daily metric jobs.

    Viewers are identified by platform (phone and web), not by role; every
    heartbeat stands for ``heartbeat_seconds`` of listening.
    """

    viewer_platforms: tuple[int, ...] = (2, 3)
    publisher_roles: tuple[str, ...] = ("t", "a")
    heartbeat_seconds: int = 30
    time_zone: str = "UTC"
