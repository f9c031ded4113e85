"""Declared schemas of the input tables."""

POSTS = {
    "id": "bigint",
    "post_author": "bigint",
    "post_date": "timestamp_ntz",
    "post_date_gmt": "timestamp_ntz",
    "post_content": "string",
    "post_title": "string",
    "post_excerpt": "string",
    "post_status": "string",
    "comment_status": "string",
    "ping_status": "string",
    "post_password": "string",
    "post_name": "string",
    "to_ping": "string",
    "pinged": "string",
    "post_modified": "timestamp_ntz",
    "post_modified_gmt": "timestamp_ntz",
    "post_content_filtered": "string",
    "post_parent": "bigint",
    "guid": "string",
    "menu_order": "int",
    "post_type": "string",
    "post_mime_type": "string",
    "comment_count": "bigint",
}

POSTMETA = {
    "meta_id": "bigint",
    "post_id": "bigint",
    "meta_key": "string",
    "meta_value": "string",
}

ITEMS = {
    "order_item_id": "bigint",
    "order_item_name": "string",
    "order_item_type": "string",
    "order_id": "bigint",
}

ITEMMETA = {
    "meta_id": "bigint",
    "order_item_id": "bigint",
    "meta_key": "string",
    "meta_value": "string",
}

STAGED_META = {
    "meta_id": "bigint",
    "entity": "string",
    "owner_id": "bigint",
    "meta_key": "string",
    "meta_value": "string",
}

ID_MAP = {"old_id": "bigint", "new_id": "bigint", "entity": "string"}

UPLOADS = {
    "upload_id": "bigint",
    "uploaded_at": "timestamp_ntz",
    "upload_type": "string",
    "delivery_no": "bigint",
    "product_id": "bigint",
    "file_name": "string",
    "file_text": "string",
}

ADMIN_REQUESTS = {
    "request_id": "bigint",
    "requested_at": "timestamp_ntz",
    "request_type": "string",
    "item_id": "bigint",
    "post_id": "bigint",
    "kind": "string",
    "specimen_no": "int",
    "test_idx": "int",
    "pos": "int",
    "sub_pos": "int",
    "field_name": "string",
    "new_value": "string",
    "opt_in": "string",
    "tests_text": "string",
    "recessives_text": "string",
    "pricing_text": "string",
    "threshold_text": "string",
    "start_date": "date",
    "end_date": "date",
    "order_status": "string",
    "customer_id": "bigint",
}

CART_LINES = {
    "cart_line_id": "bigint",
    "added_at": "timestamp_ntz",
    "cart_key": "string",
    "user_id": "bigint",
    "product_id": "bigint",
    "quantity": "int",
    "order_item_id": "bigint",
    "specimens": "array<struct<specimen_id:string,genetics:string,tests:array<string>,pick_mode:string>>",
    "display_text": "string",
}

SHOP_USERS = {
    "user_id": "bigint",
    "email": "string",
    "user_role": "string",
    "meta": "array<struct<meta_id:bigint,meta_key:string,meta_value:string>>",
}

TABLE_SCHEMAS = {
    "posts": POSTS,
    "postmeta": POSTMETA,
    "order_items": ITEMS,
    "order_itemmeta": ITEMMETA,
    "staged_posts": POSTS,
    "staged_items": ITEMS,
    "staged_meta": STAGED_META,
    "id_map": ID_MAP,
    "uploads": UPLOADS,
    "admin_requests": ADMIN_REQUESTS,
    "cart_lines": CART_LINES,
    "shop_users": SHOP_USERS,
}


def to_ddl(columns: dict[str, str]) -> str:
    """Format the schema as a DDL string for ``spark.read.schema``."""
    return ", ".join(f"{name} {data_type}" for name, data_type in columns.items())
