-- uses: alert_log, alert_messages
SELECT project_id, alert_date, message AS subject,
       concat_ws(chr(10),
           format('Critical overrun on project {} ({})', project_id, coalesce(client, 'unknown')),
           'Region: ' || coalesce(region, 'unknown'),
           format('Breached on: {}, in phase {}', alert_date, coalesce(deployment_status, 'unknown')),
           format('Overrun: {:.1f}%', round_even(overrun_pct * 10, 0) / 10),
           format('Spend to date: ${:,} {} budget', round_even(abs(overrun_usd), 0)::BIGINT,
                  if(overrun_usd < 0, 'under', 'over')),
           'Projection at completion: ' || coalesce(
               format('${:,} {} budget', round_even(abs(projected_overrun_usd), 0)::BIGINT,
                      if(projected_overrun_usd < 0, 'under', 'over')),
               'unknown'),
           'Health: ' || coalesce(format('{:.1f}/100', health_score), 'unknown'),
           'Next step: escalate to the programme director and finance lead; review within 24 hours.'
       ) AS body
FROM alert_log JOIN alert_messages USING (alert_type, project_id, alert_date)
WHERE alert_type = 'CRITICAL'
