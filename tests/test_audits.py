"""Table audits and decoders against their SQL statements."""

from __future__ import annotations

import pytest

from halo.plans import audits as au
from tests.conftest import assert_matches_sql, sf

CASES = [
    (au.link_table_audit, au.LINK_AUDIT_SQL),
    (au.dangling_endpoints, au.DANGLING_SQL),
    (au.account_flags_validation, au.FLAG_VALIDATION_SQL),
    (au.decode_account_flags, au.DECODED_FLAGS_SQL),
    (au.link_triplets, au.TRIPLETS_SQL),
]


@pytest.mark.parametrize("folder", ["odd", "sf0.001", "sf0.01"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, folder, job, sql):
    base = sf(folder)
    assert_matches_sql(job(spark, base), base, sql)
