"""Order export layouts: the text columns of each marketplace's export and their header names."""

from __future__ import annotations

import re

MEESHO_COLUMNS = (
    "reason_for_credit_entry", "sub_order_no", "order_date", "customer_state", "product_name",
    "sku", "size", "quantity", "supplier_listed_price", "supplier_discounted_price", "packet_id",
)
FLIPKART_COLUMNS = (
    "ordered_on", "shipment_id", "order_item_id", "order_id", "hsn_code", "order_state",
    "order_type", "fsn", "sku", "product", "invoice_no", "cgst", "igst", "sgst", "invoice_date",
    "invoice_amount", "selling_price_per_item", "shipping_and_handling_charges", "quantity",
    "price_inc_fkmp_contribution_subsidy", "buyer_name", "ship_to_name", "address_line_1",
    "address_line_2", "city", "state", "pin_code", "dispatch_after_date", "dispatch_by_date",
    "form_requirement", "tracking_id", "package_length_cm", "package_breadth_cm",
    "package_height_cm", "package_weight_kg", "ready_to_make", "with_attachment",
)
AMAZON_COLUMNS = (
    "date", "fnsku", "asin", "msku", "title", "event_type", "reference_id", "quantity",
    "fulfillment_center", "disposition", "reason", "country",
)


def _union_in_order(*groups):
    seen = []
    for g in groups:
        for c in g:
            if c not in seen:
                seen.append(c)
    return tuple(seen)


# Every text column of any layout, in export order, each once: the shape of a raw order line.
ORDER_TEXT_COLUMNS = _union_in_order(MEESHO_COLUMNS, FLIPKART_COLUMNS, AMAZON_COLUMNS)

# Header names that the general naming rule does not produce.
HEADER_NAME_EXCEPTIONS = {
    "Supplier Listed Price (Incl. GST + Commission)": "supplier_listed_price",
    "Supplier Discounted Price (Incl GST and Commision)": "supplier_discounted_price",
    "Invoice Date (mm/dd/yy)": "invoice_date",
}


def column_for_header_field(field: str) -> str:
    """Column name for a header field: lower case, runs of other characters become '_'."""
    if field in HEADER_NAME_EXCEPTIONS:
        return HEADER_NAME_EXCEPTIONS[field]
    return re.sub(r"[^0-9a-z]+", "_", field.lower()).strip("_")


def split_header(header: str) -> list[str]:
    """Header fields: split on commas, surrounding double quotes removed."""
    return [re.sub(r'^"+|"+$', "", f) for f in header.split(",")]
