-- Direct when the routing's first pair is a hub route, else Connection.
SELECT routing,
    CASE WHEN left(routing, 7) IN (
        'LAD-ACC', 'LAD-CAB', 'LAD-CBT', 'LAD-CPT', 'LAD-DUE', 'LAD-FIH', 'LAD-GRU', 'LAD-HAV', 'LAD-JNB',
        'LAD-LIS', 'LAD-LOS', 'LAD-LUO', 'LAD-MAD', 'LAD-MPM', 'LAD-MSZ', 'LAD-NOV', 'LAD-OPO', 'LAD-PNR',
        'LAD-SDD', 'LAD-SPP', 'LAD-SVP', 'LAD-SZA', 'LAD-TMS', 'LAD-UGO', 'LAD-VHC', 'LAD-VPE', 'LAD-WDH',
        'ACC-LAD', 'CAB-LAD', 'CBT-LAD', 'CPT-LAD', 'DUE-LAD', 'FIH-LAD', 'GRU-LAD', 'HAV-LAD', 'JNB-LAD',
        'LIS-LAD', 'LOS-LAD', 'LUO-LAD', 'MAD-LAD', 'MPM-LAD', 'MSZ-LAD', 'NOV-LAD', 'OPO-LAD', 'PNR-LAD',
        'SDD-LAD', 'SPP-LAD', 'SVP-LAD', 'SZA-LAD', 'TMS-LAD', 'UGO-LAD', 'VHC-LAD', 'VPE-LAD', 'WDH-LAD'
    ) THEN 'Direct' ELSE 'Connection' END AS connection
FROM (SELECT DISTINCT routing FROM sold_segments) r
