"""Nine synthetic CSV files, small enough to compute the expected tables and check results by hand."""

from collections.abc import Iterable
from pathlib import Path

FILES = {
    "orders": [
        "order_id,customer_id,order_status,order_purchase_timestamp,order_approved_at,"
        "order_delivered_customer_date,order_estimated_delivery_date",
        "o1,c1,delivered,2018-01-01 23:00:00,2018-01-01 23:30:00,2018-01-02 01:00:00,2018-01-10 00:00:00",
        "o1,c1,delivered,2018-01-01 23:00:00,2018-01-01 23:30:00,2018-01-02 01:00:00,2018-01-10 00:00:00",
        "o2,c2,delivered,2018-01-15 10:00:00,not-a-date,2018-01-20 09:00:00,2018-01-20 00:00:00",
        "o3,c1,delivered,2018-01-20 08:00:00,,,2018-02-01 00:00:00",
        "o4,c9,delivered,2018-03-05 12:00:00,,2018-03-08 12:00:00,",
        "o5,c2,canceled,2018-03-06 12:00:00,,,2018-03-20 00:00:00",
        "o6,c2,delivered,not-a-date,,2018-03-09 12:00:00,2018-03-20 00:00:00",
        ",c2,delivered,2018-03-07 12:00:00,,,",
    ],
    "customers": [
        "customer_id,customer_unique_id,Customer City,customer_state",
        "c1,u1, Sao Paulo ,sp",
        "c1,u1,SAO PAULO,SP",
        "c2,u1,Rio,rj",
        ",u3,Natal,rn",
    ],
    "order_items": [
        "order_id,order_item_id,product_id,seller_id,price,freight_value",
        "o1,1,p1,s1,50.00,5.00",
        "o1,2,p1,s2,50.00,0.00",
        "o2,1,p2,s1,0.00,7.50",
        "o2,2,p3,s1,32.50,-1.00",
        "o4,1,p1,s1,20.00,2.00",
        "o4,2,,s1,99.00,9.00",
    ],
    "order_payments": [
        "order_id,payment_sequential,payment_type,payment_installments,payment_value",
        "o1,1,voucher,1,25.00",
        "o1,2,credit_card,3,80.00",
        "o2,1,boleto,1,20.00",
        "o2,2,voucher,1,20.00",
        "o3,1,not_defined,1,0.00",
        "o4,1,debit_card,1,22.00",
    ],
    "products": ["product_id,product_weight_g", "p1,500", "p2,0", "p3,"],
    "sellers": ["seller_id,seller_zip_code_prefix", "s1,01310"],
    "order_reviews": ["review_id,review_comment_message", 'r1,"late,', 'but ""fine"""'],
    "geolocation": [
        "geolocation_zip_code_prefix,geolocation_lat",
        "01310,NaN",
        "01310,",
    ],
    "product_category_translation": [
        "product_category_name,product_category_name_english"
    ],
}


def write_landing_files(landing_dir: Path, tables: Iterable[str] = tuple(FILES)) -> str:
    """Write one CSV file per table to the landing directory and return the directory path."""
    landing_dir.mkdir(exist_ok=True)
    for table in tables:
        (landing_dir / f"{table}.csv").write_text("\n".join(FILES[table]) + "\n")
    return str(landing_dir)
