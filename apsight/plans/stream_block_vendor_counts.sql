SELECT snapshot, block_id, vendor, n_networks FROM ({area_vendor_count})
