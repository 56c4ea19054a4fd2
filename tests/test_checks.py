"""Quality jobs against their DuckDB statements, and checks that must fire on the odd tables."""

import pytest

from salesmart.operators import quality
from salesmart.plans import checks as c
from tests.compare import assert_same_rows, data_dir

CHECKS = [
    ("check_not_null", c.check_not_null, c.CHECK_NOT_NULL_SQL),
    ("check_unique", c.check_unique, c.CHECK_UNIQUE_SQL),
    ("check_relationships", c.check_relationships, c.CHECK_RELATIONSHIPS_SQL),
    ("check_quantity_positive", c.check_quantity_positive, c.CHECK_QUANTITY_POSITIVE_SQL),
    ("check_discount_range", c.check_discount_range, c.CHECK_DISCOUNT_RANGE_SQL),
    ("check_net_not_above_gross", c.check_net_not_above_gross, c.CHECK_NET_NOT_ABOVE_GROSS_SQL),
    ("check_margin_range", c.check_margin_range, c.CHECK_MARGIN_RANGE_SQL),
    ("check_not_future", c.check_not_future, c.CHECK_NOT_FUTURE_SQL),
    ("audit_price_by_discount", c.audit_price_by_discount, c.AUDIT_PRICE_BY_DISCOUNT_SQL),
    ("audit_code_collisions", c.audit_code_collisions, c.AUDIT_CODE_COLLISIONS_SQL),
    ("check_suite", c.check_suite, c.CHECK_SUITE_SQL),
    ("source_profile", c.source_profile, c.SOURCE_PROFILE_SQL),
    ("source_links", c.source_links, c.SOURCE_LINKS_SQL),
]


@pytest.mark.parametrize("name,job,sql", CHECKS, ids=[e[0] for e in CHECKS])
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_check_matches_sql(spark, name, job, sql, scale):
    folder = data_dir(scale)
    assert_same_rows(job(spark, folder), folder, sql)


def test_suite_has_sixty_checks(spark, odd):
    rows = c.check_suite(spark, odd).collect()
    assert len(rows) == 60 == len(quality.declared_checks())
    checks = [r["check"] for r in rows]
    assert checks.count("not_null") == 40 and checks.count("unique") == 12
    assert sum(ch.startswith("relationship_") for ch in checks) == 3
    failing = {(r["table"], r["check"]) for r in rows if not r["passed"]}
    # The odd tables carry repeated sales rows, null keys and orphan codes.
    assert ("ecom_sales", "unique") in failing
    assert ("fct_sales", "relationship_product") in failing
    assert ("fct_sales", "quantity_positive") in failing


def test_not_null_has_seventeen_rows(spark, sf0001):
    assert c.check_not_null(spark, sf0001).count() == 17
