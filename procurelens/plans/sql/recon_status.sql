SELECT invoice_id, recon_status FROM recon
