"""Spark session fixture that forces large-scale code paths on a small corpus."""

from __future__ import annotations

import pytest

from reelrank.llm.fingerprints import MAX_INLINE_TERMS
from reelrank.llm.html_extraction import BROADCAST_WRAPPER_BYTES
from reelrank.llm.near_duplicates import BLOCK_TEXTS, ROW_SKETCHES


@pytest.fixture(scope="session")
def narrow_spark(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    session.conf.set("spark.sql.shuffle.partitions", 2)
    for limit, value in {
        BLOCK_TEXTS: 12,
        ROW_SKETCHES: 4,
        MAX_INLINE_TERMS: 3,
        BROADCAST_WRAPPER_BYTES: 0,
    }.items():
        session.conf.set(limit.name, value)
    return session
