SELECT DISTINCT ON (id)
    CAST(id AS VARCHAR) AS state_change_id,
    CAST(id_orden AS VARCHAR) AS order_id,
    CAST(id_estado AS VARCHAR) AS state_id,
    CAST(id_usuario AS VARCHAR) AS user_id,
    created_at AS changed_at,
    motivo AS change_reason,
    notificado = 1 AS is_pickup_notified,
    notificado_cc = 1 AS is_certificate_notified
FROM cambios_estados_ordenes
ORDER BY id, _ingested_at DESC
