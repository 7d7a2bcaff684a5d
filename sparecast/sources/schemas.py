"""The declared schemas of the input tables."""

from __future__ import annotations

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

STRING = StringType()
INT = IntegerType()
LONG = LongType()
DATE = DateType()
BOOLEAN = BooleanType()
AMOUNT = DecimalType(18, 4)


def schema_of(**columns: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


INPUT_SCHEMAS = {
    "erp_documents": schema_of(
        doc_id=LONG,
        doc_type=STRING,
        doc_num=LONG,
        doc_date=DATE,
        created_date=DATE,
        cancelled=STRING,
        partner_id=STRING,
        partner_name=STRING,
        seller_id=LONG,
        total=AMOUNT,
        tax=AMOUNT,
        currency=STRING,
        remarks=STRING,
    ),
    "erp_lines": schema_of(
        doc_id=LONG,
        doc_type=STRING,
        line_no=LONG,
        item_id=STRING,
        qty=AMOUNT,
        base_type=INT,
        base_doc_id=LONG,
        base_line_no=LONG,
    ),
    "articles": schema_of(
        item_id=STRING,
        description=STRING,
        group_id=LONG,
        brand_id=LONG,
        category=STRING,
        subcategory=STRING,
        item_type=STRING,
        uom=STRING,
        last_purchase_date=DATE,
        last_purchase_price=AMOUNT,
        min_order_qty=AMOUNT,
        sellable=STRING,
        purchasable=STRING,
        inventoried=STRING,
        is_valid=STRING,
        frozen=STRING,
    ),
    "warehouse_stock": schema_of(
        item_id=STRING,
        warehouse=STRING,
        on_hand=AMOUNT,
        committed_qty=AMOUNT,
        on_order=AMOUNT,
        avg_cost=AMOUNT,
        min_stock=AMOUNT,
        max_stock=AMOUNT,
    ),
    "list_prices": schema_of(item_id=STRING, price_list=LONG, price=AMOUNT),
    "article_groups": schema_of(group_id=LONG, group_name=STRING),
    "brands": schema_of(brand_id=LONG, brand=STRING),
    "sellers": schema_of(seller_id=LONG, seller_name=STRING),
    "brand_params": schema_of(
        row_no=LONG, brand=STRING, stocked=BOOLEAN, target_months=STRING
    ),
    "lifecycle_params": schema_of(
        row_no=LONG,
        category=STRING,
        subcategory=STRING,
        item_type=STRING,
        lifecycle_months=INT,
    ),
    "visit_forms": schema_of(
        form_id=LONG,
        submitted_at=TimestampType(),
        visit_date=DATE,
        seller_name=STRING,
        customer_name=STRING,
        visit_type=STRING,
        visit_comment=STRING,
        product_interest=STRING,
        needs_follow_up=BOOLEAN,
        follow_up_date=DATE,
    ),
}
