-- Age and lifecycle class of each current object.
SELECT zone, object_key, size_bytes, age_days, storage_class FROM tiered_objects
