"""Load staged couriers and deliveries into the delivery model."""

from functools import partial

from tiffinhouse.model import dimensions
from tiffinhouse.model.documents import parse_staged_records
from tiffinhouse.model.facts import build_delivery_facts
from tiffinhouse.model.tables import (
    DM_COURIERS,
    DM_DELIVERIES,
    DM_ORDERS,
    DM_TIMESTAMPS,
    FCT_DELIVERIES,
    STG_COURIERS,
    STG_DELIVERIES,
    COURIER_FK,
    ORDER_FK,
    TIMESTAMP_FK,
)
from tiffinhouse.plans.increment import Increment, TableLoad
from tiffinhouse.sources.schemas import (
    COURIER_FIELDS,
    DELIVERY_DETAILS,
    DELIVERY_FIELDS,
    DELIVERY_MEASURES,
    pick,
)


def load_couriers(run: Increment) -> None:
    staged_df = run.changes(STG_COURIERS).accepted()
    couriers = parse_staged_records(staged_df, "_id", pick(COURIER_FIELDS, "name"))
    run.target.upsert(dimensions.build_courier_dimension(couriers))


def load_deliveries(run: Increment) -> None:
    # Include quarantined staging rows: a newly quarantined delivery must be removed from the dimension.
    staged_df = run.changes(STG_DELIVERIES).rows()
    fields = pick(DELIVERY_FIELDS, *DELIVERY_DETAILS, *DELIVERY_MEASURES)
    deliveries = dimensions.normalize_delivery_keys(
        parse_staged_records(staged_df, "delivery_id", fields)
    )
    resolve_foreign_keys = partial(
        dimensions.delivery_dimension, keys_apart=run.in_bulk
    )
    run.link(
        deliveries,
        resolve_foreign_keys,
        COURIER_FK,
        ORDER_FK,
        TIMESTAMP_FK,
        made_from=staged_df,
    )


def load_delivery_facts(run: Increment) -> None:
    """Upsert delivery facts, which inherit their dimension row's foreign keys and quarantine status."""
    run.target.upsert(build_delivery_facts(run.changes(DM_DELIVERIES).rows()))


LOADS = (
    TableLoad(DM_COURIERS, (STG_COURIERS,), load_couriers),
    TableLoad(
        DM_DELIVERIES,
        (STG_DELIVERIES, DM_COURIERS, DM_ORDERS, DM_TIMESTAMPS),
        load_deliveries,
    ),
    TableLoad(FCT_DELIVERIES, (DM_DELIVERIES,), load_delivery_facts),
)
