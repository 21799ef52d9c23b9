"""Every fact against the plain-Python rules, as multisets of rows."""

from collections import Counter

import pytest

from starloom.plans import loads
from tests import brute

FACTS = {
    "ad_view": loads.ad_view_facts,
    "iap": loads.iap_facts,
    "purchase_action": loads.purchase_action_facts,
    "cancel_purchase": loads.cancel_purchase_facts,
    "level_event": loads.level_event_facts,
    "item_transaction": loads.item_transaction_facts,
    "player_action": loads.player_action_facts,
    "player_activity": loads.player_activity_facts,
    "screen": loads.screen_facts,
    "user_behavior": loads.user_behavior_facts,
    "movie_info": loads.movie_info_facts,
    "init_movie": loads.init_movie_facts,
    "movie_click": loads.movie_click_facts,
    "api_call": loads.api_call_facts,
    "user_login": loads.user_login_facts,
    "purchase_fail_report": loads.purchase_fail_report_facts,
    "feedback": loads.feedback_facts,
}


@pytest.mark.parametrize("folder", ["sf001", "odd"])
@pytest.mark.parametrize("fact", sorted(FACTS))
def test_fact(spark, request, folder, fact):
    root = request.getfixturevalue(folder)
    df = FACTS[fact](spark, root).drop("batch_id")
    got = Counter(tuple(r) for r in df.collect())
    want = Counter(brute.fact_rows(root, fact))
    assert got == want
