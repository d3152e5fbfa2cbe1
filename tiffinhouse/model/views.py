"""Reporting views of the model, either read from a warehouse or derived from the sources."""

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tiffinhouse.model import dimensions, facts, marts, staging, tables
from tiffinhouse.model.documents import (
    ORDER_HEADER_FIELDS,
    get_latest_couriers,
    get_latest_deliveries,
    get_latest_documents,
    get_latest_orders,
)
from tiffinhouse.model.payments import get_effective_payments
from tiffinhouse.model.tariff import STANDARD_TARIFF, TariffStore, Tariff
from tiffinhouse.operators.constraints import filter_valid
from tiffinhouse.sources.cursor_scans import document_in_scope, id_in_scope
from tiffinhouse.sources.extracts import Sources
from tiffinhouse.sources.schemas import DELIVERY_DETAILS, DELIVERY_MEASURES
from tiffinhouse.storage.spec import INVALID_ROW_ID_COLUMN, TableSpec
from tiffinhouse.storage.warehouse import Warehouse


class DerivedModel:
    """Lazy DataFrames equivalent to the tables of a warehouse loaded from `sources`.

    Applies the same rules as the load jobs but persists nothing, so it also supports point-in-time
    queries. Natural keys are used in place of all surrogate keys.
    """

    def __init__(self, sources: Sources, tariff: Tariff = STANDARD_TARIFF):
        self._sources = sources
        self.tariff = tariff

    @cached_property
    def ranks(self) -> DataFrame:
        return filter_valid(
            staging.rank_rows(self._sources["bonus_ranks"].where(id_in_scope()))
        )

    @cached_property
    def accounts(self) -> DataFrame:
        return filter_valid(
            staging.account_rows(self._sources["bonus_users"].where(id_in_scope()))
        )

    @cached_property
    def users(self) -> DataFrame:
        return filter_valid(
            dimensions.build_user_dimension(
                self._documents("user_docs", "name", "login")
            )
        )

    @cached_property
    def restaurants(self) -> DataFrame:
        return filter_valid(
            dimensions.build_restaurant_dimension(
                self._documents("restaurant_docs", "name")
            )
        )

    @cached_property
    def couriers(self) -> DataFrame:
        couriers = get_latest_couriers(self._sources["courier_records"])
        return filter_valid(
            dimensions.build_courier_dimension(couriers.withColumn("id", F.col("_id")))
        )

    @cached_property
    def sightings(self) -> DataFrame:
        return filter_valid(dimensions.product_sightings(self._baskets))

    @cached_property
    def sightings_alone(self) -> DataFrame:
        """Same rows as `sightings`, but cheaper when there is no sales query to share the shuffle."""
        order_items = self._orders("restaurant_key", "order_items", wide=True)
        return filter_valid(dimensions.product_sightings(order_items))

    @cached_property
    def products(self) -> DataFrame:
        product_dimension = dimensions.build_product_dimension(
            self.sightings, self.restaurants
        )
        return product_dimension.withColumn("id", F.col("product_id"))

    @cached_property
    def checked_orders(self) -> DataFrame:
        """All staged orders. `problems` holds any errors that exclude a row from `orders`."""
        return dimensions.order_dimension(self._headers, self.restaurants, self.users)

    @cached_property
    def orders(self) -> DataFrame:
        return filter_valid(self.checked_orders)

    @cached_property
    def labelled_orders(self) -> DataFrame:
        """`orders` enriched with `restaurant_name` and `user_login`."""
        parent_dimensions = self.restaurants, self.users
        return filter_valid(
            dimensions.order_dimension(self._headers, *parent_dimensions, labelled=True)
        )

    @cached_property
    def sales(self) -> DataFrame:
        sales_facts = facts.sales_facts(
            self._baskets, self.orders, self.products, self._payments
        )
        return filter_valid(sales_facts).drop(INVALID_ROW_ID_COLUMN)

    @cached_property
    def booked_lines(self) -> DataFrame:
        """A superset of `sales` without the order filter. Cheaper if orders are joined downstream."""
        return filter_valid(
            facts.booked_lines(self._baskets, self.products, self._payments)
        ).drop(INVALID_ROW_ID_COLUMN)

    @cached_property
    def checked_deliveries(self) -> DataFrame:
        """All staged deliveries. `problems` holds any errors that exclude a row from the dimension."""
        return self._linked_deliveries()

    @cached_property
    def deliveries(self) -> DataFrame:
        return filter_valid(
            facts.build_delivery_facts(self._linked_deliveries(*DELIVERY_MEASURES))
        )

    @cached_property
    def labelled_deliveries(self) -> DataFrame:
        """`deliveries` enriched with `courier_name`."""
        delivery_dimension = self._linked_deliveries(*DELIVERY_MEASURES, labelled=True)
        return filter_valid(facts.build_delivery_facts(delivery_dimension))

    @cached_property
    def settlement(self) -> DataFrame:
        return marts.build_daily_settlement(
            self.booked_lines, self.orders, self.restaurants, self.tariff
        )

    @cached_property
    def courier_months(self) -> DataFrame:
        """Monthly courier payouts, with the `tier` and any errors in `problems` that block payment."""
        return marts.courier_months(self.deliveries, self.couriers, self.tariff)

    @cached_property
    def ledger(self) -> DataFrame:
        return filter_valid(self.courier_months).drop("tier")

    @cached_property
    def _headers(self) -> DataFrame:
        return self._orders(*ORDER_HEADER_FIELDS)

    @cached_property
    def _baskets(self) -> DataFrame:
        """Order items, selected separately to avoid shuffling them in the order header joins."""
        return self._orders("restaurant_key", "order_items")

    @cached_property
    def _payments(self) -> DataFrame:
        return get_effective_payments(self._sources["bonus_outbox"])

    def _orders(self, *columns: str, wide: bool = False) -> DataFrame:
        order_docs = self._sources["order_docs"].where(document_in_scope())
        return get_latest_orders(order_docs, *columns, wide=wide).withColumn(
            "id", F.col("order_key")
        )

    def _documents(self, source: str, *columns: str) -> DataFrame:
        documents = get_latest_documents(
            self._sources[source].where(document_in_scope()), *columns
        )
        return documents.withColumn("id", F.col("_id"))

    def _linked_deliveries(self, *fields: str, labelled: bool = False) -> DataFrame:
        records = get_latest_deliveries(
            self._sources["delivery_records"], *DELIVERY_DETAILS, *fields
        )
        staged = records.dropna(subset=["order_ts"]).withColumn(
            "id", F.col("delivery_id")
        )
        time_dimension = filter_valid(
            dimensions.build_time_dimension(self._headers)
        ).withColumn("id", F.col("ts"))
        return dimensions.delivery_dimension(
            dimensions.normalize_delivery_keys(staged),
            self.couriers,
            self.orders,
            time_dimension,
            labelled,
        )


def _stored_table_property(spec: TableSpec) -> cached_property:
    return cached_property(lambda model: model.warehouse.read(spec))


class StoredModel:
    """Exposes the same attributes as `DerivedModel`, read from the tables of a loaded warehouse."""

    ranks = _stored_table_property(tables.STG_BONUS_RANKS)
    accounts = _stored_table_property(tables.STG_BONUS_USERS)
    users = _stored_table_property(tables.DM_USERS)
    restaurants = _stored_table_property(tables.DM_RESTAURANTS)
    couriers = _stored_table_property(tables.DM_COURIERS)
    sightings = _stored_table_property(tables.PRODUCT_OBSERVATIONS)
    sightings_alone = _stored_table_property(tables.PRODUCT_OBSERVATIONS)
    products = _stored_table_property(tables.DM_PRODUCTS)
    orders = _stored_table_property(tables.DM_ORDERS)
    sales = _stored_table_property(tables.FCT_PRODUCT_SALES)
    booked_lines = _stored_table_property(tables.FCT_PRODUCT_SALES)
    deliveries = _stored_table_property(tables.FCT_DELIVERIES)
    settlement = _stored_table_property(tables.SETTLEMENT_REPORT)
    ledger = _stored_table_property(tables.COURIER_LEDGER)

    def __init__(self, warehouse: Warehouse):
        self.warehouse = warehouse
        _, self.tariff = TariffStore(warehouse).in_force()

    @cached_property
    def checked_orders(self) -> DataFrame:
        return self.warehouse.table(tables.DM_ORDERS).snapshot().rows()

    @cached_property
    def labelled_orders(self) -> DataFrame:
        orders = dimensions.with_parent_label(
            self.orders, tables.RESTAURANT_FK, self.restaurants
        )
        return dimensions.with_parent_label(orders, tables.USER_FK, self.users)

    @cached_property
    def labelled_deliveries(self) -> DataFrame:
        return dimensions.with_parent_label(
            self.deliveries, tables.COURIER_FK, self.couriers
        )

    @cached_property
    def checked_deliveries(self) -> DataFrame:
        deliveries = self.warehouse.table(tables.DM_DELIVERIES).snapshot().rows()
        return deliveries.dropna(subset=["order_ts"])

    @cached_property
    def courier_months(self) -> DataFrame:
        return marts.courier_months(self.deliveries, self.couriers, self.tariff)


Model = DerivedModel | StoredModel


def open_model(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> Model:
    """Open the model stored in `warehouse_dir` if given, otherwise derive it from the extracts."""
    if warehouse_dir:
        return StoredModel(Warehouse.existing(spark, warehouse_dir))
    return DerivedModel(Sources.in_folder(spark, source_dir))
