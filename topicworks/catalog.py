"""Registry of the batch jobs, streaming jobs and queries that can be run by name."""

import inspect
from collections.abc import Callable
from types import ModuleType

from topicworks.plans.bank import jobs as bank_jobs
from topicworks.plans.bank import publishing
from topicworks.plans.bank import queries as bank_queries
from topicworks.plans.colours import jobs as colour_jobs
from topicworks.plans.colours import queries as colour_queries
from topicworks.plans.orders import jobs as order_jobs
from topicworks.plans.orders import queries as order_queries
from topicworks.plans.profiles import jobs as profile_jobs
from topicworks.plans.profiles import queries as profile_queries
from topicworks.plans.topics import jobs as topic_jobs
from topicworks.plans.topics import queries as topic_queries
from topicworks.plans.users import erasure
from topicworks.plans.users import queries as user_queries
from topicworks.streaming import (
    bank,
    colours,
    grace_join,
    holdings,
    orders,
    paid_orders,
    payments,
    profiles,
)
from topicworks.streaming import queries as stream_queries
from topicworks.streaming import topics

# Each job takes a SparkSession and keyword arguments, and runs immediately when called.
BATCH_JOBS = (
    order_jobs.backfill_paid_orders,
    order_jobs.publish_paid_orders,
    order_jobs.correct_paid_orders,
    order_jobs.publish_order_outbox,
    order_jobs.rekey_order_topic,
    order_jobs.build_order_status,
    order_jobs.build_suggestions,
    order_jobs.train_payment_model,
    order_jobs.score_orders,
    publishing.publish_bank_outbox,
    bank_jobs.validate_movements,
    bank_jobs.backfill_balances,
    bank_jobs.build_balance_changelog,
    bank_jobs.load_movements,
    bank_jobs.merge_balances,
    bank_jobs.repair_movements,
    bank_jobs.build_activity_sketches,
    colour_jobs.rekey_colour_lines,
    colour_jobs.backfill_colour_counts,
    colour_jobs.build_colour_changelog,
    profile_jobs.merge_profiles,
    profile_jobs.build_profile_history,
    profile_jobs.compact_changelog,
    topic_jobs.collect_dead_letters,
    erasure.erase_users,
)

# Each factory takes a SparkSession and keyword arguments, and returns an unstarted `StreamJob`.
STREAM_JOBS = (
    paid_orders.stream_paid_orders,
    paid_orders.stream_paid_order_table,
    orders.stream_order_fanout,
    orders.stream_orders_with_profile,
    orders.stream_product_demand,
    grace_join.stream_grace_join,
    payments.stream_clean_payments,
    payments.stream_payment_timeouts,
    bank.stream_balances,
    bank.stream_receipts,
    bank.stream_overdraft_alerts,
    bank.stream_hourly_totals,
    bank.stream_sessions,
    colours.stream_colour_counts,
    profiles.stream_profile_table,
    profiles.stream_profile_counts,
    profiles.stream_discount_changes,
    holdings.stream_balance_by_profile,
    topics.stream_archive,
    topics.stream_to_kafka,
)


def _get_public_functions(*modules: ModuleType) -> dict[str, Callable]:
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


# Each query takes a SparkSession and a data directory, and returns a DataFrame.
QUERIES = _get_public_functions(
    order_queries,
    bank_queries,
    colour_queries,
    profile_queries,
    user_queries,
    topic_queries,
    stream_queries,
)
