SELECT usage_id, fecha, ruta, estacion, tipologia, medio_pago, usos_pagos, usos_total, valor_recaudo, cargado_en, lote FROM (
  SELECT *, row_number() OVER (PARTITION BY usage_id ORDER BY cargado_en ASC) AS rk FROM usage_records) WHERE rk = 1
